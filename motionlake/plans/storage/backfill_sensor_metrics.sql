SELECT *, startdate::DATE AS metric_date FROM {{archive_means}}
