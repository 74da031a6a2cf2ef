-- The deny patterns, in the order in which the audit tries them.
SELECT * FROM (VALUES
    (1, 'quoted', '%"%'),
    (2, 'events', '%_EVENTS_%'),
    (3, 'avsessions', '%_AVSESSIONS_%'),
    (4, 'visits', '%_VISITS_%'),
    (5, 'temp', '%TEMP_%')
) AS rules(priority, label, pattern)
