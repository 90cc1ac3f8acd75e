"""The five marketplaces as data.

Each ``PlatformSpec`` names the export table, the workbook layout and which
export column feeds which field of the shared customer, order and delivery
tables. Money columns differ by marketplace and are built by a small
function per platform in ``operators.orders``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PlatformSpec:
    name: str
    tag: str
    table: str
    file_prefix: str
    header_row: int
    # (export column, workbook header) in export column order.
    headers: tuple[tuple[str, str], ...]
    order_no: str
    product_id: str
    option_name: str
    mobile: str
    customer_id: str | None
    customer_name: str
    customer_tel: str | None
    ordered_at: str
    paid_at: str
    quantity: str
    # Delivery fields: address, postcode, message, pickup_method,
    # recipient_mobile, recipient_tel, recipient_name.
    delivery: dict
    # Cells read with parse() and with copy() by the order job.
    parsed_cells: tuple[str, ...]
    copied_cells: tuple[str, ...]
    # Order time text format and its shape.
    time_pattern: str
    gift: str | None = None
    order_status: str | None = None
    sheet_name: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.headers)

    @property
    def header_names(self) -> tuple[str, ...]:
        return tuple(h for _, h in self.headers)


ELEVEN = PlatformSpec(
    name="eleven",
    tag="11st",
    table="eleven_export",
    file_prefix="11st",
    header_row=1,
    # 11st order export headers, in export column order.
    headers=(
        ("order_no", "주문번호"), ("product_no", "상품번호"), ("option_name", "옵션"), ("quantity", "수량"),
        ("buyer_id", "구매자ID"), ("buyer_name", "구매자"), ("buyer_mobile", "휴대폰번호"), ("buyer_tel", "전화번호"),
        ("ordered_at", "주문일시"), ("paid_at", "결제일시"), ("order_amount", "주문금액"),
        ("seller_base_discount", "판매자기본할인금액"), ("seller_extra_discount", "판매자 추가할인금액"),
        ("service_fee", "서비스이용료"), ("settlement_amount", "정산예정금액"), ("shipping_fee", "배송비"),
        ("address", "주소"), ("postcode", "우편번호"), ("delivery_message", "배송메시지"),
        ("recipient_name", "수취인"), ("order_status", "주문상태"),
    ),
    order_no="order_no",
    product_id="product_no",
    option_name="option_name",
    mobile="buyer_mobile",
    customer_id="buyer_id",
    customer_name="buyer_name",
    customer_tel="buyer_tel",
    ordered_at="ordered_at",
    paid_at="paid_at",
    quantity="quantity",
    delivery=dict(address="address", postcode="postcode", message="delivery_message", pickup_method=None,
                  recipient_mobile="buyer_mobile", recipient_tel="buyer_tel", recipient_name="recipient_name"),
    parsed_cells=("quantity", "seller_base_discount", "seller_extra_discount"),
    copied_cells=("order_amount", "service_fee", "settlement_amount", "shipping_fee"),
    time_pattern=r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
)

NAVER = PlatformSpec(
    name="naver",
    tag="네이버",
    table="naver_export",
    file_prefix="smartstore",
    header_row=1,
    sheet_name="발주발송관리",
    # Naver smart-store order export headers, in export column order.
    headers=(
        ("line_order_no", "상품주문번호"), ("order_no", "주문번호"), ("product_no", "상품번호"), ("option_name", "옵션정보"),
        ("quantity", "수량"), ("buyer_id", "구매자ID"), ("buyer_name", "구매자명"), ("buyer_mobile", "구매자연락처"),
        ("ordered_at", "주문일시"), ("paid_at", "결제일"), ("product_price", "상품가격"), ("option_price", "옵션가격"),
        ("pay_order_fee", "네이버페이 주문관리 수수료"), ("sales_link_fee", "매출연동 수수료"),
        ("settlement_amount", "정산예정금액"), ("shipping_fee", "배송비 합계"), ("gift", "사은품"),
        ("order_status", "주문상태"), ("address", "통합배송지"), ("postcode", "우편번호"),
        ("delivery_message", "배송메세지"), ("delivery_method", "배송방법"),
        ("recipient_contact1", "수취인연락처1"), ("recipient_contact2", "수취인연락처2"), ("recipient_name", "수취인명"),
    ),
    order_no="order_no",
    product_id="product_no",
    option_name="option_name",
    mobile="buyer_mobile",
    customer_id="buyer_id",
    customer_name="buyer_name",
    customer_tel=None,
    ordered_at="ordered_at",
    paid_at="paid_at",
    quantity="quantity",
    gift="gift",
    order_status="order_status",
    delivery=dict(address="address", postcode="postcode", message="delivery_message", pickup_method="delivery_method",
                  recipient_mobile="recipient_contact1", recipient_tel="recipient_contact2", recipient_name="recipient_name"),
    parsed_cells=("quantity", "product_price", "option_price", "pay_order_fee", "sales_link_fee"),
    copied_cells=("settlement_amount", "shipping_fee"),
    time_pattern=r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
)

COUPANG = PlatformSpec(
    name="coupang",
    tag="쿠팡",
    table="coupang_export",
    file_prefix="coupang",
    header_row=0,
    # Coupang delivery-list export headers, in export column order.
    headers=(
        ("bundle_no", "묶음배송번호"), ("order_no", "주문번호"), ("option_id", "옵션ID"),
        ("listed_product_name", "등록상품명"), ("listed_option_name", "등록옵션명"), ("quantity", "구매수(수량)"),
        ("buyer_name", "구매자"), ("buyer_mobile", "구매자전화번호"), ("order_date", "주문일"), ("paid_amount", "결제액"),
        ("shipping_fee", "배송비"), ("address", "수취인 주소"), ("postcode", "우편번호"),
        ("delivery_message", "배송메세지"), ("recipient_mobile", "수취인전화번호"), ("recipient_name", "수취인이름"),
    ),
    order_no="order_no",
    product_id="option_id",
    option_name="listed_option_name",
    mobile="buyer_mobile",
    customer_id=None,
    customer_name="buyer_name",
    customer_tel=None,
    ordered_at="order_date",
    paid_at="order_date",
    quantity="quantity",
    delivery=dict(address="address", postcode="postcode", message="delivery_message", pickup_method=None,
                  recipient_mobile="recipient_mobile", recipient_tel=None, recipient_name="recipient_name"),
    parsed_cells=("quantity", "paid_amount"),
    copied_cells=("shipping_fee",),
    time_pattern=r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
)

ALWAYS = PlatformSpec(
    name="always",
    tag="올웨이즈",
    table="always_export",
    file_prefix="alwayz",
    header_row=0,
    # Alwayz order export headers, in export column order.
    headers=(
        ("order_no", "주문아이디"), ("product_no", "상품아이디"), ("product_name", "상품명"), ("option_name", "옵션"),
        ("quantity", "수량"), ("recipient_name", "수령인"), ("recipient_mobile", "수령인 연락처"),
        ("ordered_at", "주문 시점"), ("product_price", "상품가격"),
        ("platform_coupon_discount", "올웨이즈 부담 쿠폰할인금"), ("seller_coupon_discount", "판매자 부담 쿠폰할인금"),
        ("settlement_base_amount", "정산대상금액(수수료 제외)"), ("shipping_fee", "배송비"), ("address", "주소"),
        ("postcode", "우편번호"), ("entrance_code", "공동현관 비밀번호"), ("receive_method", "수령 방법"),
    ),
    order_no="order_no",
    product_id="product_no",
    option_name="option_name",
    mobile="recipient_mobile",
    customer_id=None,
    customer_name="recipient_name",
    customer_tel=None,
    ordered_at="ordered_at",
    paid_at="ordered_at",
    quantity="quantity",
    delivery=dict(address="address", postcode="postcode", message="entrance_code", pickup_method="receive_method",
                  recipient_mobile="recipient_mobile", recipient_tel=None, recipient_name="recipient_name"),
    parsed_cells=("quantity", "platform_coupon_discount", "seller_coupon_discount"),
    copied_cells=("product_price", "settlement_base_amount", "shipping_fee"),
    time_pattern=r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$",
)

AUCTION = PlatformSpec(
    name="auction",
    tag="옥션",
    table="auction_export",
    file_prefix="esm",
    header_row=0,
    # Auction / Gmarket (ESM) order export headers, in export column order.
    headers=(
        ("sales_channel", "판매채널"), ("order_no", "주문번호"), ("product_no", "상품번호"), ("option_name", "옵션"),
        ("quantity", "수량"), ("buyer_id", "구매자아이디"), ("buyer_name", "구매자명"), ("buyer_mobile", "구매자 휴대폰"),
        ("buyer_tel", "구매자 전화번호"), ("ordered_at", "주문일자(결제확인전)"), ("paid_at", "결제일"),
        ("sale_amount", "판매금액"), ("seller_coupon_discount", "판매자쿠폰할인"), ("buyer_coupon_amount", "구매쿠폰적용금액"),
        ("member_discount", "우수회원할인"), ("service_fee", "서비스이용료"), ("settlement_amount", "정산예정금액"),
        ("shipping_fee", "배송비 금액"), ("gift", "사은품"), ("address", "주소"), ("postcode", "우편번호"),
        ("delivery_message", "배송시 요구사항"), ("recipient_mobile", "수령인 휴대폰"),
        ("recipient_tel", "수령인 전화번호"), ("recipient_name", "수령인명"),
    ),
    order_no="order_no",
    product_id="product_no",
    option_name="option_name",
    mobile="buyer_mobile",
    customer_id="buyer_id",
    customer_name="buyer_name",
    customer_tel="buyer_tel",
    ordered_at="ordered_at",
    paid_at="paid_at",
    quantity="quantity",
    gift="gift",
    delivery=dict(address="address", postcode="postcode", message="delivery_message", pickup_method=None,
                  recipient_mobile="recipient_mobile", recipient_tel="recipient_tel", recipient_name="recipient_name"),
    parsed_cells=("quantity", "seller_coupon_discount", "buyer_coupon_amount", "member_discount"),
    copied_cells=("sale_amount", "service_fee", "settlement_amount", "shipping_fee"),
    time_pattern=r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}$",
)

PLATFORMS: tuple[PlatformSpec, ...] = (ELEVEN, NAVER, COUPANG, ALWAYS, AUCTION)
BY_NAME = {p.name: p for p in PLATFORMS}
BY_TAG = {p.tag: p for p in PLATFORMS}
