-- Map links, longitude first, or a dash without usable coordinates.
SELECT id,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0
            THEN 'https://maps.example/?ll=' || CAST(longitude AS VARCHAR) || '%2C' || CAST(latitude AS VARCHAR) || '&z=16'
            ELSE '-' END AS link
FROM addresses
