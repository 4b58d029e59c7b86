import sys

from tallyhawk.cli import main

sys.exit(main())
