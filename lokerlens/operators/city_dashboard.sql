-- City of each cleaned posting, dashboard gazetteer.
SELECT source_platform, seq, location,
  CASE WHEN location IS NULL THEN 'Unknown'
    WHEN contains(lower(location), 'jakarta') OR contains(lower(location), 'kebayoran') OR contains(lower(location), 'menteng') OR contains(lower(location), 'kuningan') OR contains(lower(location), 'senayan') OR contains(lower(location), 'sudirman') THEN 'Jakarta'
    WHEN contains(lower(location), 'surabaya') THEN 'Surabaya'
    WHEN contains(lower(location), 'bandung') THEN 'Bandung'
    WHEN contains(lower(location), 'semarang') THEN 'Semarang'
    WHEN contains(lower(location), 'tangerang') THEN 'Tangerang'
    WHEN contains(lower(location), 'bekasi') THEN 'Bekasi'
    WHEN contains(lower(location), 'denpasar') THEN 'Denpasar'
    WHEN contains(lower(location), 'medan') THEN 'Medan'
    ELSE 'Lainnya' END AS city
FROM cleaned_postings
