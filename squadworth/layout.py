"""Column definitions for the feature table and the 30-feature layout used for training and scoring."""

KEY = ("player_id", "year")
LABEL = "market_value_in_eur"
PREDICTION = "predicted_value"
LEAGUE = "current_club_domestic_competition_id"

STATS = ("yellow_cards", "red_cards", "goals", "assists", "minutes_played")
CLUB_FEATURES = ("stadium_seats", "national_team_players")
NUMERIC_FEATURES = ("contract_expiration_year", *STATS, *CLUB_FEATURES, "age")

# The categorical levels (position, foot and league code) that are one-hot encoded in the scoring layout.
LEVELS = {
    "position": ("Attack", "Defender", "Goalkeeper", "Midfield"),
    "foot": ("Both", "Left", "Right"),
    LEAGUE: (
        "BE1",
        "DK1",
        "ES1",
        "FR1",
        "GB1",
        "GR1",
        "IT1",
        "L1",
        "NL1",
        "PO1",
        "RU1",
        "SC1",
        "TR1",
        "UKR1",
    ),
}

# Profile columns excluded from the feature table. Models that learn their categorical levels can add them back.
OFF_FIELD_COLUMNS = (
    "current_club_id",
    "sub_position",
    "country_of_citizenship",
    "country_of_birth",
    "city_of_birth",
    "agent_name",
)

PANEL_COLUMNS = (*KEY, *LEVELS, "height_in_cm", *NUMERIC_FEATURES, LABEL)


def indicator_name(column: str, level: str) -> str:
    """Return the name of the one-hot feature for one level of a categorical column."""
    return f"{column}_{level.lower()}"


# Maps each player attribute to the feature columns that encode it.
ATTRIBUTES = {
    **{name: (name,) for name in NUMERIC_FEATURES},
    **{
        column: tuple(indicator_name(column, level) for level in levels)
        for column, levels in LEVELS.items()
    },
}

FEATURES = tuple(feature for features in ATTRIBUTES.values() for feature in features)
