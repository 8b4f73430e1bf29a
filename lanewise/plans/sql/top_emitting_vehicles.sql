WITH vehicles AS (
    SELECT vehicle_id, count(*) AS vehicle_seconds, round(sum(vehicle_co2), 2) AS co2
    FROM {{identified_observations}}
    GROUP BY vehicle_id
    HAVING co2 > 0
), ranked AS (
    SELECT row_number() OVER heaviest AS rank, *,
           sum(co2::DECIMAL(24, 2)) OVER heaviest / sum(co2::DECIMAL(24, 2)) OVER () AS cumulative_share,
           rank / count(*) OVER () AS fleet_share
    FROM vehicles
    WINDOW heaviest AS (ORDER BY co2 DESC, vehicle_id)
)
SELECT * FROM ranked WHERE rank <= (SELECT min(rank) FROM ranked WHERE cumulative_share >= 0.5)
