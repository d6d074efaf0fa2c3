"""ordermart: retail landing, history and analytics tables built as Spark DataFrame jobs.

The library turns raw customer, product and order records pulled from a paged
JSON API into cleaned staging tables, type 2 change history, point-in-time
facts and revenue / product / retention / churn marts, with data-quality
reports at every layer.  Every operator is a function over DataFrames so that
Catalyst plans the whole job and the work is spread over the cluster.
"""

__version__ = "0.1.0"
