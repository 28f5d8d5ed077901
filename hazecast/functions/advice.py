"""Health advice for an air-quality index (AQI)."""

from pyspark.sql import Column
from pyspark.sql.functions import element_at

from hazecast.functions.levels import label_by_thresholds
from hazecast.functions.numbers import as_column, nested_literal

# Inclusive lower AQI bounds of advice bands 2 to 5.
BAND_THRESHOLDS = (50, 100, 150, 200)

# Titles and texts for each band, from best to worst air quality.
ADVICE = (
    {
        "Head outside": "The air suits sport and play of any length.",
        "Air your rooms": "This is a good moment to let outdoor air through the house.",
        "No special care": "People with asthma or heart trouble can follow their usual day.",
    },
    {
        "Carry on": "Most people will notice nothing and need not change their plans.",
        "Listen to your body": "If pollution tends to bother you, ease off when you cough.",
        "Pick quiet streets": "Run and cycle away from heavy traffic.",
    },
    {
        "Shield the vulnerable": "Children, older people and patients should cut time outdoors.",
        "Train lightly": "Swap hard outdoor exercise for a walk and take more breaks.",
        "Carry your medicine": "Have your inhaler or heart medication within reach.",
    },
    {
        "Move activity indoors": "Everyone should put off long or hard work in the open.",
        "Wear a respirator": "Use a close-fitting particle mask for errands.",
        "Shut the smog out": "Close the windows and set ventilation to recirculate.",
    },
    {
        "Stay inside": "Leave home only when you must, and then only with a particle mask.",
        "Make a clean room": "Seal one room, filter its air and burn nothing indoors.",
        "Get help early": "Call a doctor at once for chest pain, dizziness or short breath.",
    },
)


def get_advice_band(aqi: Column | str) -> Column:
    """Return the advice band for an AQI value, from 1 (best) to 5 (worst)."""
    return label_by_thresholds(aqi, BAND_THRESHOLDS, range(1, len(ADVICE) + 1))


def get_advice_items(band: Column | str) -> Column:
    """Return the advice for a band as an array of ``(item_no, title, advice)`` structs."""
    advice_by_band = [
        [
            {"item_no": item_no, "title": title, "advice": text}
            for item_no, (title, text) in enumerate(items.items(), start=1)
        ]
        for items in ADVICE
    ]
    schema = "array<array<struct<item_no int, title string, advice string>>>"
    return element_at(nested_literal(advice_by_band, schema), as_column(band))
