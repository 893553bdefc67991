"""Expressions shared by the batch, streaming and warehouse jobs.

Helpers return Columns, or SQL strings where views or larger expressions need to embed them.
"""
