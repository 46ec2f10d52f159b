-- Brazil's 27 state codes by region.
SELECT unnest(string_split(states, ' ')) AS state, region
FROM (VALUES
    ('South', 'PR RS SC'),
    ('Southeast', 'SP RJ MG ES'),
    ('Central-West', 'DF GO MT MS'),
    ('Northeast', 'AL BA CE MA PB PE PI RN SE'),
    ('North', 'AC AM AP PA RO RR TO')
) AS listed (region, states)
