SELECT DISTINCT * FROM {{raw_without_nan}}
