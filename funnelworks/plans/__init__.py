"""Reports and jobs, with one package per business area.

In each package, the topic modules define DataFrame transformations, ``queries`` runs them on a directory of
input tables via ``query(spark, data_dir)``, and ``sql`` provides equivalent reference SQL for the tests.
"""
