"""Job entry points.  Each job takes a session and the folder holding the shop's
tables and returns its result as a DataFrame; jobs that publish a table write
it under the shared folder first and return what was written."""
