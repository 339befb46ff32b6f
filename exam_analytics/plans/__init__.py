"""The project's jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is the folder holding the input tables (``microdados``,
``solicitacao``, ``estados``, ``gabarito``) as Parquet. Every job builds
its plan lazily from those tables; jobs that must keep a result (the
statistics snapshot, the normalised model, exports, stream outputs) write
it under the session's storage root.
"""
