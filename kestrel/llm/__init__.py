"""Preparing text corpora for language-model training, one module per operator.

Every operator takes DataFrames and returns DataFrames. Work inside tasks is done on Arrow
batches with numpy; grouping, joining and counting are left to Spark. Executors need this
package importable (install it there, or ship it with ``--py-files``).
"""
