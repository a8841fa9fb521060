"""End-to-end jobs. Each public job takes ``(spark, tables_dir)``: a folder holding the network's tables as
``<table>.parquet`` datasets. Jobs that the network stores write their table under :func:`output_dir` and
return it read back; the others return a lazy DataFrame."""
