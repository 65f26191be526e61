"""Set-oriented operators: months, enrollment joins, code checks, data tests and review."""
