"""ludoscope: game-catalogue analytics as Spark jobs.

The library cleans a store catalogue, user reviews and user libraries into
flat tables, scores review sentiment with a word lexicon, ranks playtime by
genre, release year and user, finds each year's best and worst rated games,
recommends similar games for every user in one batch, and profiles the raw
inputs.  Every job is a DataFrame plan on Spark's public API.

Modules:

* ``sources``   - declared schemas, raw readers, Python-literal line parsing,
                  a versioned table store.
* ``functions`` - ``Column -> Column`` transforms (cleaning, price, dates,
                  sentiment, word tokens).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (first row per
                  key, top-k, encodings, statistics, similarity).
* ``plans``     - the build jobs, queries and reports.
* ``streaming`` - Structured Streaming versions of ingest and aggregates.
* ``jobs``      - one entry point per job, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
