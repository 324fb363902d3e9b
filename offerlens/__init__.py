"""offerlens: categorise, index and search retail offers with Spark.

The package turns raw offer, brand and category tables into keyed offers
with product categories, embeds offer text into a vector table, and answers
whole tables of free-text requests with ranked offers and generated
recommendations.  Every operator takes and returns Spark DataFrames, so the
same code runs on a laptop and on a cluster.

Sub-packages:

* ``sources``   - table schemas, readers, CSV hand-off files, catalog tables.
* ``functions`` - column expressions: ids, text normalisation, set text,
                  embedders and label scorers.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs that read a folder of tables.
* ``streaming`` - Structured Streaming jobs over the offer feed and the
                  request log.
"""

__version__ = "0.1.0"
