SELECT * FROM {{log_means}}
