"""tessera: batch jobs over delimited text and database tables, built on Spark DataFrames.

* ``tessera.sources``: text folders as tables of lines, JDBC tables.
* ``tessera.functions``: Column expressions for strict parsing, cell encoding and report lines.
* ``tessera.operators``: parsers, the occupation ranking, record processors, key-value cells, sinks.
* ``tessera.plans``: end-to-end jobs and their runs over a folder of tables.
* ``tessera.streaming``: the same jobs kept current as files or rows arrive.
"""

__version__ = "0.1.0"
