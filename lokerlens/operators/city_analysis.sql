-- City of each cleaned posting, analysis gazetteer.
SELECT source_platform, seq, location,
  CASE WHEN location IS NULL THEN 'Unknown'
    WHEN contains(lower(location), 'jakarta selatan') THEN 'Jakarta'
    WHEN contains(lower(location), 'jakarta pusat') THEN 'Jakarta'
    WHEN contains(lower(location), 'jakarta timur') THEN 'Jakarta'
    WHEN contains(lower(location), 'jakarta barat') THEN 'Jakarta'
    WHEN contains(lower(location), 'jakarta utara') THEN 'Jakarta'
    WHEN contains(lower(location), 'jakarta raya') THEN 'Jakarta'
    WHEN contains(lower(location), 'dki jakarta') THEN 'Jakarta'
    WHEN contains(lower(location), 'dki-jakarta') THEN 'Jakarta'
    WHEN contains(lower(location), 'kebayoran') THEN 'Jakarta'
    WHEN contains(lower(location), 'menteng') THEN 'Jakarta'
    WHEN contains(lower(location), 'kuningan') THEN 'Jakarta'
    WHEN contains(lower(location), 'senayan') THEN 'Jakarta'
    WHEN contains(lower(location), 'sudirman') THEN 'Jakarta'
    WHEN contains(lower(location), 'surabaya') THEN 'Surabaya'
    WHEN contains(lower(location), 'bandung') THEN 'Bandung'
    WHEN contains(lower(location), 'semarang') THEN 'Semarang'
    WHEN contains(lower(location), 'tangerang') THEN 'Tangerang'
    WHEN contains(lower(location), 'bekasi') THEN 'Bekasi'
    WHEN contains(lower(location), 'denpasar') THEN 'Denpasar'
    WHEN contains(lower(location), 'medan') THEN 'Medan'
    WHEN contains(lower(location), 'yogyakarta') THEN 'Yogyakarta'
    WHEN contains(lower(location), 'malang') THEN 'Malang'
    WHEN contains(lower(location), 'makassar') THEN 'Makassar'
    WHEN contains(lower(location), 'pekalongan') THEN 'Pekalongan'
    WHEN contains(lower(location), 'bogor') THEN 'Bogor'
    WHEN contains(lower(location), 'depok') THEN 'Depok'
    ELSE 'Lainnya' END AS city
FROM cleaned_postings
