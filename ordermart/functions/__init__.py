"""Column functions: cleaning, money, time parsing."""

from ordermart.functions.clean import clean_email, clean_enum, clean_text, money, parse_instant

__all__ = ["clean_email", "clean_enum", "clean_text", "money", "parse_instant"]
