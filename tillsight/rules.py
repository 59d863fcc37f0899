"""The retailer's business rules: codes, thresholds and the trading calendar."""

import tomllib
from dataclasses import dataclass
from datetime import date

# Library calls default to this fixed Sunday so that results are reproducible.
# The CLI passes today's date instead.
DEFAULT_RUN_DATE = date(2020, 11, 15)


@dataclass(frozen=True)
class Rules:
    """Business rule configuration for interpreting the sales data.

    Attributes:
        online_stores: Store ids treated as online for channel classification.
        online_prefix: Store id prefix treated as online for first-season segments.
        main_source: Data source of the customers and stores included in new-customer metrics.
        excluded_source: Data source whose sales lines are excluded from purchases.
        qualifying_cents: Net amount that one of a new customer's first-season transactions must reach.
        first_valid_season: Earliest season in which a customer can qualify as new.
        kids_department: Kids' department code, also used as its letter in the family segment.
        womens_department: Women's department code and family segment letter.
        mens_department: Men's department code and family segment letter.
        baby_marker: Substring of the age description that identifies baby products.
        fiscal_start_month: First month of the fiscal year, which starts on the 1st.
        season_start_months: First month of each season, which starts on the 1st.
        lenient_codes: Ignore ASCII case and trailing spaces when comparing codes, as many source
            databases do. If enabled, the codes above must be uppercase.
    """

    online_stores: tuple[str, ...] = ("801", "802", "803")
    online_prefix: str = "8"
    main_source: str = "MAIN"
    excluded_source: str = "EXCLUDE"
    qualifying_cents: int = 2000
    first_valid_season: int = 201601
    kids_department: str = "K"
    womens_department: str = "W"
    mens_department: str = "M"
    baby_marker: str = "BABY"
    fiscal_start_month: int = 2
    season_start_months: tuple[int, ...] = (2, 8)
    lenient_codes: bool = False

    @classmethod
    def from_file(cls, path: str) -> "Rules":
        """Load rules from a TOML file, using the defaults for omitted values."""
        with open(path, "rb") as file:
            values = tomllib.load(file)
        return cls(
            **{
                name: tuple(v) if isinstance(v, list) else v
                for name, v in values.items()
            }
        )
