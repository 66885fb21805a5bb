"""leadlens: retail-lending lead scoring and income assessment on Apache Spark.

The package turns four bank tables (customer master, transaction ledger, app
event log, loan outcomes) into ranked, explained sales leads:

    ledger -> categorise -> affordability features -> income model --+
    customers ----------------------------------------------------+---> score, rank
    events  -> intent features -> propensity model ---------------+       |
                                    explanations <-------------------------+
    outcomes -> training labels, backtests        guidance, search, portfolio reports

Every operator is a plain function from DataFrames to a DataFrame, so stages
compose with ``DataFrame.transform`` and Catalyst optimises the whole plan.

Sub-packages:

* ``sources``   declared schemas, readers and writers (Parquet, CSV, JSON Lines)
* ``functions`` column-level helpers (text normalisation, Indian money format,
                distributed row numbering, exact medians)
* ``operators`` the relational and ML operators of each stage
* ``plans``     batch jobs that chain operators and write stage tables, plus
                one query function per named result
* ``streaming`` Structured Streaming versions of the ledger and event jobs
"""

__version__ = "0.1.0"
