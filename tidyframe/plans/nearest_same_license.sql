-- The nearest license of the same kind and another account within a kilometre, in force on 30 June 2024.
WITH places AS (
  SELECT DISTINCT license_code, account_number, license_id, latitude, longitude FROM (@license_terms@) AS terms
  WHERE DATE '2024-06-30' BETWEEN license_term_start_date AND license_term_expiration_date
    AND license_code IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
  SELECT a.license_id, b.license_id AS nearest_license_id, 2 * 6371008.8 * asin(least(1.0, sqrt(
      pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
  FROM places a JOIN places b ON a.license_code = b.license_code AND a.license_id <> b.license_id AND a.account_number <> b.account_number
)
SELECT license_id, nearest_license_id, distance_m FROM pairs WHERE distance_m <= 1000
QUALIFY row_number() OVER (PARTITION BY license_id ORDER BY distance_m, nearest_license_id) = 1
