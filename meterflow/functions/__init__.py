"""Native column expressions: tokens, keys, time parts, score bands, case text."""

from meterflow.functions.columns import *
