"""Scalar Column expressions."""

from tradeloom.functions.scalars import *
