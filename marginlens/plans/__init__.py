"""Named jobs over a folder of ledger tables.

Every public job here takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` and returns a DataFrame.  Jobs that store tables write them
under the session's shared checkpoint folder (see
:func:`marginlens.session.work_folder`).
"""
