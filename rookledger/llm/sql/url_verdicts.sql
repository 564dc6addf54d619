WITH rules(verdict, rule_host, rule_path) AS (
    VALUES
        ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'),
        ('block', 'com', '/de/')
), parsed AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), decided AS (
    SELECT *,
        (
            SELECT arg_max(
                {'rule': rule_host || rule_path, 'verdict': verdict}, length(rule_host || rule_path)
            )
            FROM rules
            WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
        ) AS longest
    FROM parsed
)
SELECT page_id, host, path, longest.rule AS rule, coalesce(longest.verdict, 'allow') AS verdict
FROM decided
