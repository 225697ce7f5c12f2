"""Default job parameters."""

from datetime import date

from forecourt.operators.catalogue import VehicleSearch

# The business date. Jobs never read the system clock, so reruns are deterministic.
TODAY = date(2025, 5, 20)
# Start date of the dealership chain's historical data.
HISTORY_START = date(2023, 6, 1)
# The initial load of the sales summary covers sales entered before this date.
SUMMARY_FOUNDED = date(2025, 3, 1)
# Start date of the second period when change requests are applied in two periods.
SECOND_CHANGE_PERIOD = date(2025, 4, 1)

ZIP_CODE = "00142"
SEARCH = VehicleSearch(
    text="ENNO t",
    body_style="SUV",
    min_price=15000,
    max_price=0,
    year_from=2016,
    year_to=2023,
)
FACETED_SEARCH = VehicleSearch(
    zip_code=ZIP_CODE,
    text="ren",
    body_style="SUV",
    min_price=10000,
    max_price=40000,
    year_from=2018,
    year_to=2023,
)
WANTED_FEATURES = ("Heated Seats", "lane keeping", "ADAPTIVE CRUISE")

# Training cutoff date for each model. Later data is held out for testing.
PRICE_TRAINING_END = date(2025, 3, 1)
QUICK_SALE_TRAINING_END = date(2025, 1, 1)
RECOMMENDATION_TRAINING_END = date(2025, 1, 1)
FORECAST_TRAINING_END = date(2025, 2, 1)
