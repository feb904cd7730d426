"""Jobs over the lead, sales and delivery tables.

Every public function here takes ``(spark, folder)``, where ``folder`` holds
the tables as ``<name>.parquet``, and returns a DataFrame.
"""
