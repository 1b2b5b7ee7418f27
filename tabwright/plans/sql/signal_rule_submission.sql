WITH
-- include: samples, classified_signals
SELECT * FROM classified_signals
