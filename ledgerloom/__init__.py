"""ledgerloom: Spark jobs that turn messy business data into validated, auditable tables.

Three families of jobs share one idea: every fix or rejection is recorded with
its reason.

* sales exports (CSV text with differing layouts and locales) to clean,
  converted, de-duplicated orders with rejected rows and an issue log;
* stored catalogue pages to typed product listings, gated by robots rules;
* inbox documents or model replies to schema-checked invoice records with
  confidence scores and a review queue.

Python helpers used inside tasks are shipped by value, so executors need
only PySpark and the standard scientific stack, not this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
