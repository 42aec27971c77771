-- The three standard periods.
WITH standard(period_name, start_date, end_date, period_type, description) AS (
    VALUES
    ('Tết Nguyên Đán 2025', DATE '2025-01-20', DATE '2025-02-10', 'Tet', 'Tết Nguyên Đán'),
    ('Black Friday 2025', DATE '2025-11-24', DATE '2025-11-30', 'BlackFriday', 'Black Friday'),
    ('Normal Period Q1 2025', DATE '2025-01-01', DATE '2025-01-19', 'Normal',
     'Thời gian bình thường')
)
SELECT period_name, start_date, end_date, period_type, description, false AS added
FROM sale_periods
UNION ALL
SELECT *, true FROM standard ANTI JOIN sale_periods USING (period_name)
