"""DataFrame operators.

Results remain exact under data skew, where a single user, city, amount or set of duplicate rows accounts for much
of the data. Operators that learn from data have separate fit and transform steps.
"""
