"""Input table schemas and related constants."""

# The monitoring namespace, and the expected unit of each metric collected from it.
METRIC_NAMESPACE = "AWS/EC2"
METRIC_UNITS = {
    "CPUUtilization": "Percent",
    "NetworkIn": "Bytes",
    "NetworkOut": "Bytes",
    "DiskReadOps": "Count",
    "DiskWriteOps": "Count",
    "CPUCreditBalance": "Count",
    "CPUSurplusCreditBalance": "Count",
}
METRIC_COLUMNS = [metric.lower() for metric in METRIC_UNITS]

# Column values that identify memory usage samples. Only instances running an agent send them.
MEMORY_SAMPLE_FILTERS = {
    "metric_namespace": "Custom/Agent",
    "metric_name": "mem_used_percent",
    "unit": "Percent",
}

# Maps price list locations to region codes. Used when the data directory has no region_names table.
REGION_CODES = {
    "Asia Pacific (Mumbai)": "ap-south-1",
    "Asia Pacific (Osaka-Local)": "ap-northeast-3",
    "Asia Pacific (Seoul)": "ap-northeast-2",
    "Asia Pacific (Singapore)": "ap-southeast-1",
    "Asia Pacific (Sydney)": "ap-southeast-2",
    "Asia Pacific (Tokyo)": "ap-northeast-1",
    "Canada (Central)": "ca-central-1",
    "China (Beijing)": "cn-north-1",
    "China (Ningxia)": "cn-northwest-1",
    "EU (Frankfurt)": "eu-central-1",
    "EU (Ireland)": "eu-west-1",
    "EU (London)": "eu-west-2",
    "EU (Paris)": "eu-west-3",
    "South America (Sao Paulo)": "sa-east-1",
    "US East (N. Virginia)": "us-east-1",
    "US East (Ohio)": "us-east-2",
    "US West (N. California)": "us-west-1",
    "US West (Oregon)": "us-west-2",
}

SCHEMAS = {
    "metric_samples": """
        instance_id string, metric_namespace string, metric_name string, unit string,
        sampled_at timestamp, sample_value double, received_at timestamp
    """,
    "metric_archive": """
        instanceid string, file_path string, period_time string, humanreadabletimestamp string,
        accountid string, az string, instancetype string, instancetags string, ebsbacked string,
        volumeids string, instancelaunchtime string, humanreadableinstancelaunchtime string,
        cpuutilization string, networkin string, networkout string, diskreadops string,
        diskwriteops string, cpucreditbalance string, cpusurpluscreditbalance string
    """,
    "instance_listings": """
        instance_id string, listed_at timestamp, account_id string, az string,
        instance_type string, state_name string, root_device_type string, launch_time timestamp,
        instance_tags array<struct<tag_key: string, tag_value: string>>,
        block_devices array<struct<device_name: string, ebs: struct<volume_id: string>>>
    """,
    "inventory_responses": """
        response_id bigint, account_id string, fetched_at timestamp, response_json string
    """,
    "price_list": """
        ratecode string, sku string, termtype string, pricedescription string, effectivedate date,
        unit string, priceperunit double, currency string, leasecontractlength string,
        purchaseoption string, product_family string, servicecode string, location_name string,
        instance_type string, instance_family string, vcpu int, memory string, storage_text string,
        network_performance string, processor_architecture string, tenancy string,
        operating_system string, pre_installed_sw string, capacitystatus string
    """,
    "region_names": "location_name string, region_code string",
    "price_lines": "file_id bigint, line_no int, line_text string",
    "network_docs": """
        doc_id bigint, region_code string, instancetype string,
        test_start struct<timesecs: bigint, num_streams: int, duration: int>,
        intervals array<struct<
            streams: array<struct<socket: int, bits_per_second: double, retransmits: int>>,
            sum: struct<seconds: double, bits_per_second: double, retransmits: int>>>,
        test_end struct<bytes_sent: bigint, bytes_received: bigint>
    """,
    "speed_tests": """
        test_id bigint, account_id string, uploaded_at timestamp, region_code string,
        instance_type string, output_json string
    """,
    "limit_checks": """
        account_id string, checked_at timestamp, check_id string, refresh_status string,
        flagged_resources array<struct<is_suppressed: boolean, metadata: array<string>>>
    """,
}

# Schema of the table that stores collector runs.
STORED_METRICS_SCHEMA = f"""
    instanceid string, period_time timestamp, accountid string, az string, instancetype string,
    instancetags string, ebsbacked boolean, volumeids string, instancelaunchtime timestamp,
    {", ".join(f"{name} double" for name in METRIC_COLUMNS)},
    period_minutes int, from_date date, to_date date, statistic string, run_date date, region string
"""

# Maps price_list columns to their names in downloaded price files, where they differ.
PRICE_FILE_COLUMN_NAMES = {
    "location_name": "location",
    "storage_text": "storage",
    "pre_installed_sw": "pre_installed_s/w",
}

# Schema of a landed throughput test document.
NETWORK_DOCUMENT_SCHEMA = """
    start struct<
        connecting_to: struct<host: string, port: int>,
        timestamp: struct<timesecs: bigint>,
        test_start: struct<protocol: string, num_streams: int, duration: int>>,
    intervals array<struct<
        streams: array<struct<socket: int, bits_per_second: double, retransmits: int>>,
        sum: struct<
            start: double, end: double, seconds: double, bytes: bigint, bits_per_second: double,
            retransmits: int, omitted: boolean>>>,
    end struct<sum_sent: struct<bytes: bigint>, sum_received: struct<bytes: bigint>>,
    instanceType string,
    region string
"""

# Schema of the Reservations field of an inventory response. Leaf fields are variants so that
# values of the wrong JSON type can be distinguished from strings.
RESERVATIONS_SCHEMA = """
    array<struct<Instances: array<struct<
        InstanceId: variant,
        InstanceType: variant,
        LaunchTime: variant,
        Placement: struct<AvailabilityZone: variant>,
        State: struct<Name: variant>,
        RootDeviceType: variant,
        Tags: array<struct<Key: variant, Value: variant>>,
        BlockDeviceMappings: array<struct<Ebs: struct<VolumeId: variant>>>>>>>
"""
