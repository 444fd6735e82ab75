"""Rendering of statement lines as CSV and PDF files in a shared folder."""

from pyspark import cloudpickle

from ledgerleaf.reports import files, pdf_file

# Pickle these modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(files)
cloudpickle.register_pickle_by_value(pdf_file)
