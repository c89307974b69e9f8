"""End-to-end jobs and reports over a folder holding the three tables.

Every function here takes the session and the folder (``responses.parquet``,
``irt_3pl.parquet``, ``irt_ability.parquet``) and returns a DataFrame; jobs
that write also return what they wrote, read back from the target.
"""
