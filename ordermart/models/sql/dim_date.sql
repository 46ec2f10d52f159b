SELECT * FROM day_attributes WHERE date_day >= DATE '2016-01-01' AND date_day < DATE '2026-12-31'
