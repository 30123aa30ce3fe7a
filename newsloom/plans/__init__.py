"""Ready-made queries: functions of a session and a folder of input tables, grouped by subject.

Beside each group's `queries.py` lie `.sql` files that state the same results by brute force, in
DuckDB's dialect. They document the rules, and the tests compare the queries with them.
"""
