"""Column expressions: parsing raw text, day windows, report labels."""
