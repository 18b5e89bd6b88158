"""Table-level operators: cleaning, linkage, star-schema construction, reports,
validation, history and graph jobs, each a function over DataFrames."""
