-- Providers whose role is exactly one of the declared roles.
SELECT * FROM provider WHERE role IN ('CARDIOLOGIST', 'NURSE', 'TECH', 'ADMIN')
