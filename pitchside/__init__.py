"""pitchside: place and review analytics on Spark.

The library loads and cleans map places, their reviews and a business
directory; profiles data quality; matches places to their nearest venue;
computes word, phrase and sentiment statistics; shrinks and models ratings;
tracks period-over-period indicators; and ranks the best places for one
search request or a whole table of them.

Layout:

* ``functions`` - ``Column -> Column`` building blocks (geo, text, nested).
* ``operators`` - ``DataFrame -> DataFrame`` operators.
* ``sources``   - readers and writers for files, tables and databases.
* ``plans``     - end-to-end jobs that read the raw tables from a folder.
* ``streaming`` - incremental and streaming versions of the cleaning jobs.
"""

__version__ = "0.1.0"
