"""Jobs: operators composed over the stored tables.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
tables, and returns a DataFrame. Parameters that the dashboards fix (the dwell
threshold, the meter look-back, the chosen day) are keyword arguments.
"""
