"""Named jobs, each a function of the session and the folder it reads.

* ``readings``, ``routes``, ``text``, ``retail``, ``feed``: jobs over parquet tables
* ``sensor_files``, ``text_files``, ``csv_files``: jobs over folders of raw files
* ``live``: streaming jobs that drain a folder and return their live table
"""
