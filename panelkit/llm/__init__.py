"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and returns a lazy DataFrame; nothing of a
corpus passes through the driver except models and tables of a stated size.
``panelkit.llm.queries`` applies the operators to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run in tasks travel with the job, so workers
# need numpy, pyarrow, regex and xxhash but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
