"""The normalised operational model, its copy in the lake and its management reports."""
