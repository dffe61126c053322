((sign(sum(s.rating)) * ((abs(sum(s.rating)) * 200 + count(s.rating)) // (2 * count(s.rating))))::DECIMAL(18, 0) / 100)::DECIMAL(10, 2)
