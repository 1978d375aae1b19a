-- Each period row with the list offer of its own type and region, if there is one.
SELECT p.*, price, vcpu
FROM period_rows p LEFT JOIN list_offers USING (instancetype, region_code)
