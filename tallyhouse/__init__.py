"""Operations analytics on Spark for trading and distribution businesses.

``functions``  column expressions: cell parsers, aging buckets, measures
``sources``    export readers, output writers and table storage
``operators``  DataFrame-to-DataFrame cleaning, reports, forecasts and checks
``plans``      batch jobs that combine operators and write their results
``streaming``  jobs that update tables incrementally as exports arrive
``queries``    one ``(spark, data_dir)`` entry point per report or job
"""

__version__ = "0.2.0"
