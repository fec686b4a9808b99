"""marquee: a PySpark engine for building a keyed film catalogue, enriching it
through a paced lookup service and matching it to cinema listing pages.

Every job is an ordinary DataFrame plan: catalogue ingest from landed title
files, detail landing from raw JSON responses, listing extraction from HTML
pages, and the reports built on top of them.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (the page parser, the title
# normaliser) are shipped with the task by value, so executors need no
# installed copy of this package and a job works from any driver folder.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
