"""Column expressions: key pseudonymisation, masking and conversions."""

from nightwatch.functions.addresses import normalize_address, with_masked_address
from nightwatch.functions.conform import (decode_flag, month_key, parse_number, since, ts_literal,
                                          whole_in_range, whole_second)
from nightwatch.functions.keys import SYSTEM_ID, UNKNOWN_ID, is_marker, pseudonymize
from nightwatch.functions.names import with_masked_name
from nightwatch.functions.text import collapse, is_residential, strip

__all__ = ["with_masked_address", "normalize_address", "decode_flag", "month_key", "parse_number", "since",
           "ts_literal", "whole_in_range", "whole_second", "SYSTEM_ID", "UNKNOWN_ID", "is_marker",
           "pseudonymize", "with_masked_name", "collapse", "is_residential", "strip"]
