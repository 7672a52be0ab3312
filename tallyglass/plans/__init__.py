"""Ready-made queries: functions of a session and a warehouse folder that give a DataFrame.

They apply the operators, jobs and streams to the dates in ``scenario``. Those that write tables do
so in a scratch store. Beside each module, a ``*_sql`` module states the same results in plain
DuckDB SQL, which the tests compare them with.
"""
