"""Table schemas, readers, writers and data generators."""

from pyspark import cloudpickle

from ledgerleaf.sources import file_merge

# Pickle file_merge by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(file_merge)
