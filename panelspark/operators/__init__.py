"""``DataFrame -> DataFrame`` operators on readings in long format.

No operator assumes that a series, a participant or a variable fits into one task. Those that must
know sizes to spread their work measure them when they are called, so calling one may run jobs. A
caller that already has a bound on the rows of any group can pass it as ``longest``.

Operators read their input more than once, so an expensive input should be materialised first.
Columns whose names start with an underscore are their working columns.
"""
