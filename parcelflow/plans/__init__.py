"""Jobs: compositions of sources, operators and sinks.

Every job function here takes ``(spark, tables)`` -- a session and the folder
holding the input tables -- and returns a DataFrame.  Nothing is collected to
the driver.
"""
