"""Runnable queries and jobs.

Each takes a session and the folder of input tables and returns its result. Those that also write files take an
``output_dir``. Where SQL can state a result, a ``.sql`` file of the same name lies beside the code.
"""
