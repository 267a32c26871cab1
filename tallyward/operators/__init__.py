"""DataFrame-to-DataFrame transformations: the cleaning rules and all reports."""
