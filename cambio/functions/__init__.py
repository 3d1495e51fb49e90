"""Column expressions: masking, money arithmetic and currency-pair helpers."""

from cambio.functions.masks import mask_email, mask_text
from cambio.functions.money import fee_factor, rate_2dp, round12, to_balance

__all__ = ["mask_text", "mask_email", "fee_factor", "rate_2dp", "round12", "to_balance"]
