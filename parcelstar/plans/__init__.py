"""Jobs and reports. Every public job is a function of ``(spark, tables_dir)`` that reads the
input tables from ``tables_dir`` and returns a DataFrame; the building blocks beneath take and
return DataFrames so that they compose."""
