"""Operators that prepare large text corpora for language-model training."""

from opinio.session import ship_by_value

ship_by_value(__name__)
