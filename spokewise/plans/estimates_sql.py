"""DuckDB reference query for the only exact result in `estimates`."""

HEAVY_HITTERS = """
    SELECT station_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM station_readings WHERE station_id IS NOT NULL GROUP BY station_id
    QUALIFY estimated_rows * 100 >= total_rows
"""
