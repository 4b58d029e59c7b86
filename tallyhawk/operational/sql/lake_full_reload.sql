-- needs: wide_images
SELECT * EXCLUDE (change_seq) FROM wide_images WHERE change_seq IS NULL AND period_year BETWEEN 2023 AND 2026
