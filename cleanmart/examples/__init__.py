"""Example jobs that apply each operator to the input tables in isolation.

They run like any other job. Use them to see how an operator is called, or to inspect a single
cleaning step when debugging a downstream result.
"""
