"""DuckDB reference queries for the history jobs. They use the naive range joins that the jobs avoid."""

from squadworth.plans.features_sql import (
    DATED_APPEARANCES,
    DATED_VALUATIONS,
    PLAYER_YEAR_FEATURES,
    STAT_SUMS,
    USABLE_VALUATIONS,
    YEARLY_MEAN_VALUE,
    YEARLY_STAT_TOTALS,
    day,
)

_DAILY_VALUES = f"""
SELECT player_id, valued_on, avg(market_value_in_eur) AS market_value_in_eur
FROM ({USABLE_VALUATIONS}) GROUP BY player_id, valued_on
"""

PREVIOUS_YEAR_FEATURES = f"""
WITH totals AS ({YEARLY_STAT_TOTALS})
SELECT p.player_id, p.year, v.market_value_in_eur AS previous_value, t.goals AS previous_goals,
       t.minutes_played AS previous_minutes,
       p.market_value_in_eur / nullif(v.market_value_in_eur, 0) AS value_ratio,
       (SELECT coalesce(sum(goals), 0) FROM totals e
        WHERE e.player_id = p.player_id AND e.year < p.year)::BIGINT AS career_goals,
       (SELECT coalesce(sum(minutes_played), 0) FROM totals e
        WHERE e.player_id = p.player_id AND e.year < p.year)::BIGINT AS career_minutes
FROM ({PLAYER_YEAR_FEATURES}) p
LEFT JOIN ({YEARLY_MEAN_VALUE}) v ON v.player_id = p.player_id AND v.year = p.year - 1
LEFT JOIN totals t ON t.player_id = p.player_id AND t.year = p.year - 1
"""

CARRIED_FORWARD_VALUE = f"""
SELECT t.player_id, t.year, valued_on, market_value_in_eur, make_date(t.year, 12, 31) - valued_on AS days_old
FROM ({YEARLY_STAT_TOTALS}) t
LEFT JOIN ({_DAILY_VALUES}) v ON v.player_id = t.player_id AND year(valued_on) <= t.year
QUALIFY row_number() OVER (PARTITION BY t.player_id, t.year ORDER BY valued_on DESC) = 1
"""

FORM_BEFORE_VALUATION = f"""
SELECT v.player_id, valued_on, market_value_in_eur, count(a.player_id) AS appearance_count, {STAT_SUMS}
FROM ({_DAILY_VALUES}) v
LEFT JOIN ({DATED_APPEARANCES}) a ON a.player_id = v.player_id AND valued_on - played_on BETWEEN 1 AND 365
GROUP BY v.player_id, valued_on, market_value_in_eur
"""

CLUB_OF_YEAR_FEATURES = f"""
WITH per_club AS (
    SELECT player_id, year, player_club_id AS club_id, coalesce(sum(minutes_played), 0)::BIGINT AS club_minutes
    FROM ({DATED_APPEARANCES}) WHERE player_club_id IS NOT NULL GROUP BY player_id, year, player_club_id
)
SELECT player_id, year, club_id, club_minutes, count(*) OVER (PARTITION BY player_id, year) AS club_count,
       stadium_seats, national_team_players
FROM per_club LEFT JOIN clubs USING (club_id)
QUALIFY row_number() OVER (PARTITION BY player_id, year ORDER BY club_minutes DESC, club_id) = 1
"""

OPPONENT_STRENGTH_FEATURES = f"""
WITH sides AS (
    SELECT DISTINCT game_id, player_club_id AS side, national_team_players AS strength
    FROM appearances LEFT JOIN clubs ON club_id = player_club_id
    WHERE game_id IS NOT NULL AND player_club_id IS NOT NULL
)
SELECT player_id, year, count(*) AS appearance_count, count(DISTINCT other.side) AS opponent_count,
       avg(other.strength) AS mean_opponent_strength,
       coalesce(sum(goals) FILTER (other.strength > own.strength), 0)::BIGINT AS goals_against_stronger
FROM ({DATED_APPEARANCES}) a
JOIN sides own ON own.game_id = a.game_id AND own.side = a.player_club_id
JOIN sides other ON other.game_id = a.game_id AND other.side <> a.player_club_id
WHERE a.game_id IN (SELECT game_id FROM sides GROUP BY game_id HAVING count(*) = 2 AND count(strength) = 2)
GROUP BY player_id, year
"""

CLUB_SPELLS = f"""
WITH sightings AS (
    SELECT player_id, played_on AS seen_on, player_club_id AS club_id FROM ({DATED_APPEARANCES})
    UNION ALL
    SELECT player_id, valued_on, current_club_id FROM ({DATED_VALUATIONS})
), days AS (
    SELECT player_id, seen_on, club_id FROM sightings WHERE player_id IS NOT NULL AND club_id IS NOT NULL
    GROUP BY player_id, seen_on, club_id
    QUALIFY row_number() OVER (PARTITION BY player_id, seen_on ORDER BY count(*) DESC, club_id) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY seen_on)
              - row_number() OVER (PARTITION BY player_id, club_id ORDER BY seen_on) AS run
    FROM days
)
SELECT player_id, row_number() OVER career AS spell_no, club_id, min(seen_on) AS valid_from,
       max(seen_on) AS last_seen_on, lead(min(seen_on)) OVER career AS valid_until
FROM runs GROUP BY player_id, club_id, run WINDOW career AS (PARTITION BY player_id ORDER BY min(seen_on))
"""

ABSENCE_FEATURES = f"""
WITH sheets AS (
    SELECT player_id, player_club_id AS club, {day("date")} AS played_on FROM appearances
    WHERE club IS NOT NULL AND played_on IS NOT NULL
), played AS (
    SELECT player_id, played_on, min(club) AS club, lag(played_on) OVER career AS last_day,
           lag(min(club)) OVER career AS last_club
    FROM sheets WHERE player_id IS NOT NULL GROUP BY player_id, played_on
    WINDOW career AS (PARTITION BY player_id ORDER BY played_on)
), gaps AS (
    SELECT p.player_id, p.played_on, count(m.played_on) AS missed
    FROM played p LEFT JOIN (SELECT DISTINCT club, played_on FROM sheets) m
        ON m.club = p.club AND m.club = p.last_club AND m.played_on > p.last_day AND m.played_on < p.played_on
    GROUP BY ALL
)
SELECT player_id, year(played_on) AS year, count(*) AS days_played, count(*) FILTER (missed > 0) AS absence_count,
       sum(missed)::BIGINT AS missed_match_days, max(missed) AS longest_absence
FROM gaps GROUP BY ALL
"""
