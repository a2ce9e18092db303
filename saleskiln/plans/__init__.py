"""Plans: the cleaning profiles and the gold tables, audits and reports built on them.

Each profile module composes the generic operators into one silver cleanser and the
dimensions, facts and aggregates that read it.  Every public function of the form
``name(spark, data_dir)`` reads the landed tables below ``data_dir`` and returns a
lazy DataFrame; the ``build_*`` functions take DataFrames so jobs can share inputs.
"""
