regexp_replace(lower(regexp_replace(coalesce(txt, ''), '([\p{Lu}\p{Ll}\p{Lt}])Σ([^\p{L}]|$)', '\1ς\2', 'g')), '(?:http|www|@|#)[^\t-\r\x1c-\x20\x85\p{Z}]+', '', 'g')
