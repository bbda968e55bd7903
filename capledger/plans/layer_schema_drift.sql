-- Per map layer and property name: features of the layer, features carrying the name, features
-- whose value is not blank, and the harmonised column the name feeds.
WITH features AS (
    SELECT DISTINCT ON (feature_no) layer_no, layer_name, feature_no, properties FROM map_features
), sizes AS (
    SELECT layer_no, layer_name, count(*) AS n_features FROM features GROUP BY layer_no, layer_name
), props AS (
    SELECT layer_no, layer_name, e.key AS property, e.value AS value
    FROM features, unnest(map_entries(properties)) AS t(e)
)
SELECT p.layer_no, p.layer_name, p.property, s.n_features,
       count(*) AS n_present,
       count(*) FILTER (WHERE regexp_replace(coalesce(p.value, ''), '[\s\x{00A0}]+', '', 'g') <> '') AS n_filled,
       CASE
           WHEN p.property IN ('CIP__', 'CIPNo', 'CIPno') THEN 'cip_number'
           WHEN p.property IN ('Name', 'Project_Ti', 'Project_Title') THEN 'project_title_map'
           WHEN p.property IN ('Location') THEN 'location_map'
           WHEN p.property IN ('Unique_Ide', 'Unique_Identifier') THEN 'cip_year_id'
           WHEN p.property IN ('New_or_Exi', 'New_or_Existing') THEN 'new_request_flag'
           WHEN p.property IN ('City_Gener', 'General_Fu', 'City_General_Funds') THEN 'general_funds'
           WHEN p.property IN ('City_Bond_', 'City_Bond_Funds') THEN 'bond_funds'
           WHEN p.property IN ('Utility_Fu', 'Utility_Funds') THEN 'utility_funds'
           WHEN p.property IN ('County_Gra', 'County_Grants') THEN 'county_grant_funds'
           WHEN p.property IN ('State_Fund', 'State_Funds') THEN 'state_funds'
           WHEN p.property IN ('Federal_Fu', 'Federal_Funds') THEN 'federal_funds'
           WHEN p.property = 'FY' THEN 'FY'
       END AS feeds
FROM props p JOIN sizes s ON p.layer_no = s.layer_no AND p.layer_name IS NOT DISTINCT FROM s.layer_name
GROUP BY p.layer_no, p.layer_name, p.property, s.n_features
